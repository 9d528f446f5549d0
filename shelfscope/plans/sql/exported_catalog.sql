-- The catalog rows without their arrival numbers.
SELECT * EXCLUDE (seq) FROM catalog_rows
