"""Read input tables, materialize intermediate results and publish output tables."""
