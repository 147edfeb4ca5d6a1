"""Health metrics for batteries, panels, loggers and the grid."""
