"""DataFrame-in, DataFrame-out operators; all data-sized work runs on executors."""
