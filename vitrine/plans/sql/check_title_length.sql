SELECT objectID, length(title)::INTEGER AS title_length FROM objects WHERE length(title) < 1 OR length(title) > 500
