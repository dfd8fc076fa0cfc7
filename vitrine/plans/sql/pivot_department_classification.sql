SELECT department,
  count(*) FILTER (WHERE classification = 'Prints') AS Prints,
  count(*) FILTER (WHERE classification = 'Drawings') AS Drawings,
  count(*) FILTER (WHERE classification = 'Ceramics') AS Ceramics,
  count(*) FILTER (WHERE classification = 'Paintings') AS Paintings,
  count(*) FILTER (WHERE classification = 'Photographs') AS Photographs
FROM objects GROUP BY department
