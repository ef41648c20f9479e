"""DataFrame -> DataFrame operators: extraction, curation, exploration, design scoring, models."""
