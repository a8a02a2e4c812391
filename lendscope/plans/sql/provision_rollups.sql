-- Previous provision and adjustment rebuilt per loan, with mismatch flags for the stored values.
WITH p AS (
  SELECT *, lag(provision_constituida) OVER (PARTITION BY numero_prestamo ORDER BY id_fecha, id_provision) AS prev_calc
  FROM loan_provisions
)
SELECT id_provision, numero_prestamo, id_fecha, provision_constituida, prev_calc,
       CAST(provision_constituida - coalesce(prev_calc, 0) AS DECIMAL(13,2)) AS adj_calc,
       provision_anterior IS DISTINCT FROM prev_calc AS prev_mismatch,
       ajuste_provision IS DISTINCT FROM CAST(provision_constituida - coalesce(prev_calc, 0) AS DECIMAL(13,2))
         AS adj_mismatch
FROM p
