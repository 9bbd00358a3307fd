"""Source readers for CSV extracts, paginated JSON, exchange rates and the order topic."""
