"""Jobs: stored tables and the batch and daily runs built from the operators."""
