"""Jobs that read a folder of tables by path and run one operator."""
