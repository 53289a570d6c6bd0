"""DataFrame -> DataFrame building blocks of the return-visit analytics."""
