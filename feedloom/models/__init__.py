"""Models that are trained on the cluster and then applied to tables and streams."""
