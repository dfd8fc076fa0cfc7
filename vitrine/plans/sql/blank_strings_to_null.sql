SELECT "objectID",
       "isHighlight",
       NULLIF("accessionNumber", '') AS "accessionNumber",
       NULLIF("accessionYear", '') AS "accessionYear",
       "isPublicDomain",
       NULLIF("primaryImage", '') AS "primaryImage",
       NULLIF("primaryImageSmall", '') AS "primaryImageSmall",
       NULLIF("additionalImages", '') AS "additionalImages",
       NULLIF("constituents", '') AS "constituents",
       NULLIF("department", '') AS "department",
       NULLIF("objectName", '') AS "objectName",
       NULLIF("title", '') AS "title",
       NULLIF("culture", '') AS "culture",
       NULLIF("period", '') AS "period",
       NULLIF("dynasty", '') AS "dynasty",
       NULLIF("reign", '') AS "reign",
       NULLIF("portfolio", '') AS "portfolio",
       NULLIF("artistRole", '') AS "artistRole",
       NULLIF("artistPrefix", '') AS "artistPrefix",
       NULLIF("artistDisplayName", '') AS "artistDisplayName",
       NULLIF("artistDisplayBio", '') AS "artistDisplayBio",
       NULLIF("artistSuffix", '') AS "artistSuffix",
       NULLIF("artistAlphaSort", '') AS "artistAlphaSort",
       NULLIF("artistNationality", '') AS "artistNationality",
       NULLIF("artistBeginDate", '') AS "artistBeginDate",
       NULLIF("artistEndDate", '') AS "artistEndDate",
       NULLIF("artistGender", '') AS "artistGender",
       NULLIF("artistWikidata_URL", '') AS "artistWikidata_URL",
       NULLIF("artistULAN_URL", '') AS "artistULAN_URL",
       NULLIF("objectDate", '') AS "objectDate",
       "objectBeginDate",
       "objectEndDate",
       NULLIF("medium", '') AS "medium",
       NULLIF("dimensions", '') AS "dimensions",
       NULLIF("measurements", '') AS "measurements",
       NULLIF("creditLine", '') AS "creditLine",
       NULLIF("geographyType", '') AS "geographyType",
       NULLIF("city", '') AS "city",
       NULLIF("state", '') AS "state",
       NULLIF("county", '') AS "county",
       NULLIF("country", '') AS "country",
       NULLIF("region", '') AS "region",
       NULLIF("subregion", '') AS "subregion",
       NULLIF("locale", '') AS "locale",
       NULLIF("locus", '') AS "locus",
       NULLIF("excavation", '') AS "excavation",
       NULLIF("river", '') AS "river",
       NULLIF("classification", '') AS "classification",
       NULLIF("rightsAndReproduction", '') AS "rightsAndReproduction",
       NULLIF("linkResource", '') AS "linkResource",
       NULLIF("metadataDate", '') AS "metadataDate",
       NULLIF("repository", '') AS "repository",
       NULLIF("objectURL", '') AS "objectURL",
       NULLIF("tags", '') AS "tags",
       NULLIF("objectWikidata_URL", '') AS "objectWikidata_URL",
       "isTimelineWork",
       NULLIF("GalleryNumber", '') AS "GalleryNumber"
FROM objects
