"""Speed layer: micro-batch scoring of order events and prediction lookups."""
