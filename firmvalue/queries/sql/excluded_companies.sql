-- Ids of companies whose quotes are known to be faulty.
SELECT unnest(['123916', '033625', '181283', '313077', '290168', '015520', '034290', '201355', '170818', '250484',
               '024584']) AS gvkey
