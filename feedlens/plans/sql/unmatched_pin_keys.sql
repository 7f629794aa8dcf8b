SELECT p.ind,
       p.ind NOT IN (SELECT ind FROM clean_geo WHERE ind IS NOT NULL) AS missing_geo,
       p.ind NOT IN (SELECT ind FROM clean_user WHERE ind IS NOT NULL) AS missing_user
FROM (SELECT DISTINCT ind FROM clean_pin WHERE ind IS NOT NULL) p
WHERE p.ind NOT IN (SELECT ind FROM clean_geo WHERE ind IS NOT NULL)
   OR p.ind NOT IN (SELECT ind FROM clean_user WHERE ind IS NOT NULL)
