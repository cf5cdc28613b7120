"""DataFrame-in, DataFrame-out operators over employee, request and export tables."""
