WITH m AS (SELECT count(*) AS c FROM (
  SELECT DISTINCT objectID, isHighlight, accessionNumber, accessionYear, isPublicDomain, primaryImage,
    primaryImageSmall, additionalImages, department, objectName, title, culture, period, dynasty, reign, portfolio,
    artistRole, artistPrefix, artistDisplayName, artistDisplayBio, artistSuffix, artistAlphaSort, artistNationality,
    artistBeginDate, artistEndDate, artistGender, artistWikidata_URL, artistULAN_URL, objectDate, objectBeginDate,
    objectEndDate, medium, dimensions, creditLine, geographyType, city, state, county, country, region, subregion,
    locale, locus, excavation, river, classification, rightsAndReproduction, linkResource, metadataDate, repository,
    objectURL, CASE WHEN json_valid(tags) THEN json(tags)::VARCHAR ELSE tags END, objectWikidata_URL,
    isTimelineWork, GalleryNumber FROM objects)),
r AS (SELECT count(*) AS c FROM objects)
SELECT m.c AS count_model, r.c AS count_raw, CASE WHEN m.c >= r.c THEN m.c - r.c + 1 ELSE 0 END AS score FROM m, r
