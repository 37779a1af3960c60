"""Jobs and reports assembled from the operators, and the standard runs over a dataset folder."""
