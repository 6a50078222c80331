"""DataFrame-to-DataFrame operators. Each processes all symbols at once and takes its dates as arguments."""
