-- uses: dollar_facts
WITH measures AS (
    SELECT
        fips, commodity, census_year,
        amount, unemployment, pop_density, cldd, htdd, prcp, tavg, tmax, tmin
    FROM dollar_facts
    WHERE commodity IS NOT NULL
), base AS (
    SELECT fips, commodity, COLUMNS(* EXCLUDE (fips, commodity)) AS "\0_2012"
    FROM measures WHERE census_year = 2012
), later AS (
    SELECT fips, commodity, COLUMNS(* EXCLUDE (fips, commodity)) AS "\0_2017"
    FROM measures WHERE census_year = 2017
)
SELECT
    fips,
    commodity,
    census_year_2012 IS NOT NULL AS in_2012,
    census_year_2017 IS NOT NULL AS in_2017,
    * EXCLUDE (fips, commodity, census_year_2012, census_year_2017)
FROM base FULL JOIN later USING (fips, commodity)
