-- Age group by risk segment: counts and default rates, empty cells as zero.
WITH apps AS (
  SELECT * REPLACE (CASE WHEN isnan(loan_int_rate) THEN NULL ELSE loan_int_rate END AS loan_int_rate,
                    CASE WHEN isnan(loan_percent_income) THEN NULL ELSE loan_percent_income END AS loan_percent_income,
                    CASE WHEN isnan(monthly_payment) THEN NULL ELSE monthly_payment END AS monthly_payment)
  FROM (SELECT DISTINCT * FROM loan_applications)
), enriched AS (
  SELECT *,
         CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
         CASE loan_grade WHEN 'A' THEN 0.1 WHEN 'B' THEN 0.2 WHEN 'C' THEN 0.3 WHEN 'D' THEN 0.4 WHEN 'E' THEN 0.5
                         WHEN 'F' THEN 0.6 WHEN 'G' THEN 0.7 ELSE 0.4 END AS lgd_estimate,
         loan_amnt AS ead_amount,
         (CASE WHEN cb_person_default_on_file = 'Y' THEN 30.0 ELSE 0.0 END)
           + coalesce(10.0 * (7 - CASE loan_grade WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3
                                                  WHEN 'E' THEN 4 WHEN 'F' THEN 5 WHEN 'G' THEN 6 END), 0.0)
           + CASE WHEN loan_int_rate IS NULL THEN 0.0 ELSE least(40.0 * loan_int_rate / 23.22, 40.0) END AS risk_score
  FROM apps
)
, s AS (
  SELECT *, CASE WHEN risk_score <= 50 THEN 'Bajo Riesgo' WHEN risk_score <= 75 THEN 'Riesgo Medio' WHEN risk_score <= 100 THEN 'Alto Riesgo' ELSE 'Riesgo Extremo' END AS risk_segment,
         CASE WHEN person_age IS NULL THEN NULL WHEN person_age <= 25 THEN '18-25' WHEN person_age <= 35 THEN '26-35'
              WHEN person_age <= 50 THEN '36-50' WHEN person_age <= 65 THEN '51-65' ELSE '65+' END AS age_group
  FROM enriched
), cells AS (
  SELECT a.age_group, r.risk_segment
  FROM (VALUES ('18-25'), ('26-35'), ('36-50'), ('51-65'), ('65+')) a(age_group),
       (VALUES ('Bajo Riesgo'), ('Riesgo Medio'), ('Alto Riesgo'), ('Riesgo Extremo')) r(risk_segment)
), g AS (
  SELECT age_group, risk_segment, count(*) AS n, avg(default_flag) AS rate
  FROM s WHERE age_group IS NOT NULL GROUP BY ALL
)
SELECT c.age_group, c.risk_segment, coalesce(g.n, 0) AS count, coalesce(g.rate, 0.0) AS default_rate
FROM cells c LEFT JOIN g USING (age_group, risk_segment)
