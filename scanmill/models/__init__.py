"""Models trained on points, voxels and frames."""
