SELECT objectID, objectBeginDate, objectEndDate FROM objects WHERE objectEndDate < objectBeginDate
