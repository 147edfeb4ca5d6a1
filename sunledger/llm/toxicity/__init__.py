"""Text toxicity scoring."""
