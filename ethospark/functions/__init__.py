"""Column-expression helpers: frame-rate scaling, geometry and window frames."""
