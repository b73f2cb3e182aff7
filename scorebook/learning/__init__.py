"""Machine learning models for questions that rule-based logic cannot answer."""
