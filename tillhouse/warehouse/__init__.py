"""Business logic for each layer: bronze ingestion, silver cleaning, history, dimensions and fact."""
