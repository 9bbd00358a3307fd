"""Column expressions shared by all layers. They use built-in Spark functions only."""
