-- The wide table: located parcels matched to their records, decoded by the seven lookups.
WITH wide AS (
  SELECT p.*, r.id AS prediction_id, r.logerror, r.transactiondate, r.loaded_at,
    l0.airconditioningdesc, l1.architecturalstyledesc, l2.buildingclassdesc, l3.heatingorsystemdesc, l4.propertylandusedesc, l5.storydesc, l6.typeconstructiondesc
  FROM properties_2017 p
  JOIN predictions_2017 r ON p.parcelid = r.parcelid
  LEFT JOIN airconditioningtype l0 ON p.airconditioningtypeid = l0.airconditioningtypeid
  LEFT JOIN architecturalstyletype l1 ON p.architecturalstyletypeid = l1.architecturalstyletypeid
  LEFT JOIN buildingclasstype l2 ON p.buildingclasstypeid = l2.buildingclasstypeid
  LEFT JOIN heatingorsystemtype l3 ON p.heatingorsystemtypeid = l3.heatingorsystemtypeid
  LEFT JOIN propertylandusetype l4 ON p.propertylandusetypeid = l4.propertylandusetypeid
  LEFT JOIN storytype l5 ON p.storytypeid = l5.storytypeid
  LEFT JOIN typeconstructiontype l6 ON p.typeconstructiontypeid = l6.typeconstructiontypeid
  WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
),
-- Land use, plausible-house ranges (NaN fails like null) and the default fills.
filtered AS (
  SELECT * REPLACE (
      CASE WHEN unitcnt IS NULL OR isnan(unitcnt) THEN 1.0 ELSE unitcnt END AS unitcnt,
      coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc)
  FROM wide
  WHERE propertylandusetypeid IN (260, 261, 262, 263, 264, 265, 266, 268, 273, 275, 276, 279)
    AND bedroomcnt < 8 AND NOT isnan(bedroomcnt)
    AND bathroomcnt < 7 AND NOT isnan(bathroomcnt)
    AND yearbuilt >= 1920 AND NOT isnan(yearbuilt)
    AND calculatedfinishedsquarefeet > 800 AND NOT isnan(calculatedfinishedsquarefeet)
),
-- The columns that keep at least 55% of values, then rows with at least 25 of those 36 present.
pruned AS (
  SELECT parcelid, id, bathroomcnt, bedroomcnt, buildingqualitytypeid, calculatedbathnbr, calculatedfinishedsquarefeet, finishedsquarefeet12, fips, fullbathcnt, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, rawcensustractandblock, regionidcity, regionidcounty, regionidzip, roomcnt, unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, censustractandblock, prediction_id, logerror, transactiondate, loaded_at, heatingorsystemdesc, propertylandusedesc
  FROM filtered
  WHERE 36 - (CAST((parcelid IS NULL) AS INTEGER) + CAST((id IS NULL) AS INTEGER) + CAST((bathroomcnt IS NULL OR isnan(bathroomcnt)) AS INTEGER) + CAST((bedroomcnt IS NULL OR isnan(bedroomcnt)) AS INTEGER) + CAST((buildingqualitytypeid IS NULL) AS INTEGER) + CAST((calculatedbathnbr IS NULL OR isnan(calculatedbathnbr)) AS INTEGER) + CAST((calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet)) AS INTEGER) + CAST((finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12)) AS INTEGER) + CAST((fips IS NULL) AS INTEGER) + CAST((fullbathcnt IS NULL OR isnan(fullbathcnt)) AS INTEGER) + CAST((heatingorsystemtypeid IS NULL) AS INTEGER) + CAST((latitude IS NULL OR isnan(latitude)) AS INTEGER) + CAST((longitude IS NULL OR isnan(longitude)) AS INTEGER) + CAST((lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet)) AS INTEGER) + CAST((propertycountylandusecode IS NULL) AS INTEGER) + CAST((propertylandusetypeid IS NULL) AS INTEGER) + CAST((propertyzoningdesc IS NULL) AS INTEGER) + CAST((rawcensustractandblock IS NULL OR isnan(rawcensustractandblock)) AS INTEGER) + CAST((regionidcity IS NULL) AS INTEGER) + CAST((regionidcounty IS NULL) AS INTEGER) + CAST((regionidzip IS NULL) AS INTEGER) + CAST((roomcnt IS NULL OR isnan(roomcnt)) AS INTEGER) + CAST((unitcnt IS NULL OR isnan(unitcnt)) AS INTEGER) + CAST((yearbuilt IS NULL OR isnan(yearbuilt)) AS INTEGER) + CAST((structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt)) AS INTEGER) + CAST((taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt)) AS INTEGER) + CAST((assessmentyear IS NULL) AS INTEGER) + CAST((landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt)) AS INTEGER) + CAST((taxamount IS NULL OR isnan(taxamount)) AS INTEGER) + CAST((censustractandblock IS NULL) AS INTEGER) + CAST((prediction_id IS NULL) AS INTEGER) + CAST((logerror IS NULL OR isnan(logerror)) AS INTEGER) + CAST((transactiondate IS NULL) AS INTEGER) + CAST((loaded_at IS NULL) AS INTEGER) + CAST((heatingorsystemdesc IS NULL) AS INTEGER) + CAST((propertylandusedesc IS NULL) AS INTEGER)) >= 25
),
shaped AS (
  SELECT bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, latitude, longitude, lotsizesquarefeet, regionidcity, regionidcounty, regionidzip, unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount, censustractandblock, prediction_id, logerror, transactiondate, loaded_at, heatingorsystemdesc, propertylandusedesc,
    CASE WHEN fips = 6037 THEN 'Los_Angeles' WHEN fips = 6059 THEN 'Orange' ELSE 'Ventura' END AS county
  FROM pruned
),
-- Sequential fences: each column's quartiles over the rows the earlier columns kept.
q1 AS (SELECT quantile_cont(bathroomcnt, 0.25) FILTER (WHERE NOT isnan(bathroomcnt)) AS a, quantile_cont(bathroomcnt, 0.75) FILTER (WHERE NOT isnan(bathroomcnt)) AS b FROM shaped),
s1 AS (SELECT shaped.* FROM shaped, q1 WHERE NOT isnan(bathroomcnt) AND bathroomcnt > a - 3.0 * (b - a) AND bathroomcnt < b + 3.0 * (b - a)),
q2 AS (SELECT quantile_cont(bedroomcnt, 0.25) FILTER (WHERE NOT isnan(bedroomcnt)) AS a, quantile_cont(bedroomcnt, 0.75) FILTER (WHERE NOT isnan(bedroomcnt)) AS b FROM s1),
s2 AS (SELECT s1.* FROM s1, q2 WHERE NOT isnan(bedroomcnt) AND bedroomcnt > a - 3.0 * (b - a) AND bedroomcnt < b + 3.0 * (b - a)),
q3 AS (SELECT quantile_cont(calculatedfinishedsquarefeet, 0.25) FILTER (WHERE NOT isnan(calculatedfinishedsquarefeet)) AS a, quantile_cont(calculatedfinishedsquarefeet, 0.75) FILTER (WHERE NOT isnan(calculatedfinishedsquarefeet)) AS b FROM s2),
s3 AS (SELECT s2.* FROM s2, q3 WHERE NOT isnan(calculatedfinishedsquarefeet) AND calculatedfinishedsquarefeet > a - 3.0 * (b - a) AND calculatedfinishedsquarefeet < b + 3.0 * (b - a)),
q4 AS (SELECT quantile_cont(taxvaluedollarcnt, 0.25) FILTER (WHERE NOT isnan(taxvaluedollarcnt)) AS a, quantile_cont(taxvaluedollarcnt, 0.75) FILTER (WHERE NOT isnan(taxvaluedollarcnt)) AS b FROM s3),
s4 AS (SELECT s3.* FROM s3, q4 WHERE NOT isnan(taxvaluedollarcnt) AND taxvaluedollarcnt > a - 3.0 * (b - a) AND taxvaluedollarcnt < b + 3.0 * (b - a)),
q5 AS (SELECT quantile_cont(landtaxvaluedollarcnt, 0.25) FILTER (WHERE NOT isnan(landtaxvaluedollarcnt)) AS a, quantile_cont(landtaxvaluedollarcnt, 0.75) FILTER (WHERE NOT isnan(landtaxvaluedollarcnt)) AS b FROM s4),
s5 AS (SELECT s4.* FROM s4, q5 WHERE NOT isnan(landtaxvaluedollarcnt) AND landtaxvaluedollarcnt > a - 3.0 * (b - a) AND landtaxvaluedollarcnt < b + 3.0 * (b - a)),
q6 AS (SELECT quantile_cont(taxamount, 0.25) FILTER (WHERE NOT isnan(taxamount)) AS a, quantile_cont(taxamount, 0.75) FILTER (WHERE NOT isnan(taxamount)) AS b FROM s5),
s6 AS (SELECT s5.* FROM s5, q6 WHERE NOT isnan(taxamount) AND taxamount > a - 3.0 * (b - a) AND taxamount < b + 3.0 * (b - a)),
q7 AS (SELECT quantile_cont(logerror, 0.25) FILTER (WHERE NOT isnan(logerror)) AS a, quantile_cont(logerror, 0.75) FILTER (WHERE NOT isnan(logerror)) AS b FROM s6),
s7 AS (SELECT s6.* FROM s6, q7 WHERE NOT isnan(logerror) AND logerror > a - 3.0 * (b - a) AND logerror < b + 3.0 * (b - a)),
-- Derived features; the year bands take their outer edges from the kept rows.
edges AS (SELECT min(yearbuilt) AS lo, max(yearbuilt) AS hi FROM s7),
cleaned AS (
  SELECT prediction_id, latitude, longitude, bedroomcnt, bathroomcnt, yearbuilt, calculatedfinishedsquarefeet,
    unitcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount, regionidzip, regionidcity, censustractandblock,
    structuretaxvaluedollarcnt, lotsizesquarefeet, regionidcounty, logerror, transactiondate, loaded_at,
    heatingorsystemdesc, propertylandusedesc, county,
    2017 - yearbuilt AS age,
    CASE WHEN taxvaluedollarcnt <> 0 AND NOT isnan(taxvaluedollarcnt) AND NOT isnan(taxamount) THEN taxamount / taxvaluedollarcnt END AS taxrate,
    CASE WHEN calculatedfinishedsquarefeet <> 0 AND NOT isnan(taxvaluedollarcnt) THEN taxvaluedollarcnt / calculatedfinishedsquarefeet END AS dollars_per_sqft,
    CAST(CASE WHEN yearbuilt > lo AND yearbuilt <= 1970 THEN 0
              WHEN yearbuilt > 1970 AND yearbuilt <= 2000 THEN 1
              WHEN yearbuilt > 2000 AND yearbuilt <= hi THEN 2 END AS INTEGER) AS age_bin,
    abs(logerror) AS abs_logerror
  FROM s7, edges
)
