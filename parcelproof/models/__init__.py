"""Statistical models for cases that the rule-based audit cannot decide."""
