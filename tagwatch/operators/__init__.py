"""DataFrame operators of the activity-recognition workflow."""
