-- Ten years of one country's pharmaceutical companies.
SELECT * FROM published_years WHERE year BETWEEN 2009 AND 2018 AND loc = 'USA' AND gsubind // 10000 = 3520
