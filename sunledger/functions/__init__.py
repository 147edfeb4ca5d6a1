"""Row-level column expressions. All use only built-in Spark functions, and none triggers a shuffle."""
