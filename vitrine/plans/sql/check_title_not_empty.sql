SELECT objectID, title FROM objects WHERE trim(title, ' ') = ''
