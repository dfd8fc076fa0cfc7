SELECT "objectID",
       "isHighlight",
       "accessionNumber",
       "accessionYear",
       "isPublicDomain",
       "primaryImage",
       "primaryImageSmall",
       "additionalImages",
       "constituents",
       "department",
       "objectName",
       "title",
       "culture",
       "period",
       "dynasty",
       "reign",
       "portfolio",
       "artistRole",
       "artistPrefix",
       "artistDisplayName",
       "artistDisplayBio",
       "artistSuffix",
       "artistAlphaSort",
       "artistNationality",
       "artistBeginDate",
       "artistEndDate",
       "artistGender",
       "artistWikidata_URL",
       "artistULAN_URL",
       "objectDate",
       "objectBeginDate",
       "objectEndDate",
       "medium",
       "dimensions",
       "measurements",
       "creditLine",
       "geographyType",
       "city",
       "country",
       "classification",
       "rightsAndReproduction",
       "metadataDate",
       "repository",
       "objectURL",
       "tags",
       "objectWikidata_URL",
       "isTimelineWork",
       "GalleryNumber"
FROM objects
