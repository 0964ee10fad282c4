"""Per-series operators: indicators, statistics and model-input preparation."""
