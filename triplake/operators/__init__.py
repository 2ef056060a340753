"""DataFrame-to-DataFrame building blocks of the pipelines."""
