"""The site registry: polling targets and change tracking."""
