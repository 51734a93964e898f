"""Named queries over a data folder, and end-to-end jobs."""
