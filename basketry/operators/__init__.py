"""DataFrame -> DataFrame building blocks.  All lazy; nothing is collected."""
