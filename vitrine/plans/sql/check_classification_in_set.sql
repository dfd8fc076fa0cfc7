SELECT objectID, classification FROM objects
WHERE classification IS NULL OR classification NOT IN ('Prints', 'Drawings', 'Ceramics', 'Textiles', 'Paintings',
  'Sculpture', 'Photographs', 'Coins', 'Arms', 'Furniture', 'Glass', 'Manuscripts', 'Jewelry')
