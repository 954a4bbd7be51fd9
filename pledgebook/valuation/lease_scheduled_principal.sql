SELECT idlease, prin_no_vat + prin_vat AS dmd_prin, prin_no_vat, prin_vat
FROM (SELECT t.idlease, sum(ppmt) + sum(residualval) + sum(buyout) AS prin_no_vat,
             sum(vatkept) AS prin_vat
      FROM totalleasecf t LEFT JOIN vat v ON v.idcf = t.idtotalleasecf
      WHERE re_sync_status = 'Active' AND is_initial = 0
      GROUP BY ALL)
