-- Kinds of the merged view's columns.
SELECT * FROM (VALUES ('userId', 'numeric'), ('movieId', 'numeric'), ('rating', 'numeric'),
  ('timestamp', 'numeric'), ('title', 'categorical'), ('genres', 'categorical'),
  ('year', 'numeric')) AS t("column", kind)
