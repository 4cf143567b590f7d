"""Column profiling: counts, ranges, percentiles, histograms and frequent values."""
