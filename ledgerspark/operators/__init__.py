"""DataFrame-in, DataFrame-out operators for orders, rates and deliveries."""
