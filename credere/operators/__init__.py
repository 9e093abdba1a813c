"""DataFrame-to-DataFrame operators: profiling, binning, scorecards, metrics, sampling,
decision policies, rule mining and models."""
