"""Data quality: rules, validation reports, the quality gate, profiling and outlier detection."""
