"""DataFrame -> DataFrame operators of the pose-analytics pipeline."""
