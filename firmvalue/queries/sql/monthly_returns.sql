-- Each chosen quote against the same issue's quote of the observed month before.
SELECT later.gvkey, later.month, later.monthno, later.iid, later.conm, later.loc, later.gsubind,
       earlier.mcend AS mcbeg, later.mcend, later.adj / earlier.adj - 1 AS tsr,
       (later.adj / earlier.adj - 1) * earlier.mcend AS usdtsr
FROM numbered_quotes AS later
JOIN numbered_quotes AS earlier
  ON earlier.gvkey = later.gvkey AND earlier.iid = later.iid AND earlier.monthno = later.monthno - 1
