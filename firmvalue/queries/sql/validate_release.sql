-- Each published row once for every rule that it breaks.
SELECT own.gvkey, own.year, unnest([
           IF(length(own.conm) > 33, 'long_name', NULL),
           IF(NOT regexp_full_match(own.loc, '[A-Z]{3}'), 'bad_country', NULL),
           IF(own.gsubind NOT BETWEEN 10000000 AND 99999999, 'bad_industry', NULL),
           IF(own.nmo NOT BETWEEN 1 AND 12, 'bad_months', NULL),
           IF(least(own.mcbeg, own.mcend) <= 0, 'bad_cap', NULL),
           IF(own.nmo = 12 AND prior.nmo = 12
              AND abs(own.mcbeg - prior.mcend) > 1e-9 * greatest(abs(own.mcbeg), abs(prior.mcend)), 'cap_break', NULL)
       ].list_distinct()) AS rule, NULL::VARCHAR AS other_gvkey
FROM published_years AS own LEFT JOIN published_years AS prior ON prior.gvkey = own.gvkey AND prior.year = own.year - 1
UNION ALL
SELECT own.gvkey, year, 'double_counted', min(other.gvkey)
FROM published_years AS own JOIN published_years AS other USING (year, ler, mcbeg, mcend, nmo)
WHERE mcbeg > 0 AND other.gvkey != own.gvkey GROUP BY own.gvkey, year
