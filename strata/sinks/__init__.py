"""Writers for lake datasets."""
