"""Tables that change only by whole, published batches."""
