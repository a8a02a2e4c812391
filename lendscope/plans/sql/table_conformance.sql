-- Every violation of the warehouse's declared not-null, key, code and reference rules, one row per offending key.
SELECT * FROM (
  SELECT 'loan_months', 'not_null', 'estado_prestamo', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE estado_prestamo IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'fecha_proceso', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE fecha_proceso IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'id_cliente', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE id_cliente IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'id_fecha', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE id_fecha IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'id_fecha_originacion', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE id_fecha_originacion IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'id_prestamo', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE id_prestamo IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'id_producto', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE id_producto IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'id_riesgo', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE id_riesgo IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'monto_actual', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE monto_actual IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'monto_original', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE monto_original IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'numero_prestamo', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE numero_prestamo IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'plazo_meses', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE plazo_meses IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'plazo_restante', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE plazo_restante IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'saldo_pendiente', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE saldo_pendiente IS NULL
  UNION ALL SELECT 'loan_months', 'not_null', 'tasa_interes', CAST(id_prestamo AS VARCHAR), 1 FROM loan_months WHERE tasa_interes IS NULL
  UNION ALL SELECT 'loan_months', 'primary_key', 'id_prestamo', CAST(id_prestamo AS VARCHAR), count(*) FROM loan_months WHERE id_prestamo IS NOT NULL GROUP BY id_prestamo HAVING count(*) > 1
  UNION ALL SELECT 'loan_months', 'allowed_values', 'estado_prestamo', estado_prestamo, 1 FROM loan_months WHERE estado_prestamo IS NOT NULL AND upper(trim(estado_prestamo)) NOT IN ('VIGENTE', 'VENCIDO', 'DEFAULT', 'PAGADO')
  UNION ALL SELECT 'loan_payments', 'not_null', 'estado_pago', CAST(id_pago AS VARCHAR), 1 FROM loan_payments WHERE estado_pago IS NULL
  UNION ALL SELECT 'loan_payments', 'not_null', 'id_fecha_pago', CAST(id_pago AS VARCHAR), 1 FROM loan_payments WHERE id_fecha_pago IS NULL
  UNION ALL SELECT 'loan_payments', 'not_null', 'id_pago', CAST(id_pago AS VARCHAR), 1 FROM loan_payments WHERE id_pago IS NULL
  UNION ALL SELECT 'loan_payments', 'not_null', 'monto_capital', CAST(id_pago AS VARCHAR), 1 FROM loan_payments WHERE monto_capital IS NULL
  UNION ALL SELECT 'loan_payments', 'not_null', 'monto_interes', CAST(id_pago AS VARCHAR), 1 FROM loan_payments WHERE monto_interes IS NULL
  UNION ALL SELECT 'loan_payments', 'not_null', 'monto_total_pago', CAST(id_pago AS VARCHAR), 1 FROM loan_payments WHERE monto_total_pago IS NULL
  UNION ALL SELECT 'loan_payments', 'not_null', 'numero_cuota', CAST(id_pago AS VARCHAR), 1 FROM loan_payments WHERE numero_cuota IS NULL
  UNION ALL SELECT 'loan_payments', 'not_null', 'numero_prestamo', CAST(id_pago AS VARCHAR), 1 FROM loan_payments WHERE numero_prestamo IS NULL
  UNION ALL SELECT 'loan_payments', 'primary_key', 'id_pago', CAST(id_pago AS VARCHAR), count(*) FROM loan_payments WHERE id_pago IS NOT NULL GROUP BY id_pago HAVING count(*) > 1
  UNION ALL SELECT 'loan_payments', 'allowed_values', 'estado_pago', estado_pago, 1 FROM loan_payments WHERE estado_pago IS NOT NULL AND upper(trim(estado_pago)) NOT IN ('APLICADO', 'REVERSADO', 'PENDIENTE')
  UNION ALL SELECT 'loan_provisions', 'not_null', 'id_fecha', CAST(id_provision AS VARCHAR), 1 FROM loan_provisions WHERE id_fecha IS NULL
  UNION ALL SELECT 'loan_provisions', 'not_null', 'id_provision', CAST(id_provision AS VARCHAR), 1 FROM loan_provisions WHERE id_provision IS NULL
  UNION ALL SELECT 'loan_provisions', 'not_null', 'numero_prestamo', CAST(id_provision AS VARCHAR), 1 FROM loan_provisions WHERE numero_prestamo IS NULL
  UNION ALL SELECT 'loan_provisions', 'not_null', 'provision_calculada', CAST(id_provision AS VARCHAR), 1 FROM loan_provisions WHERE provision_calculada IS NULL
  UNION ALL SELECT 'loan_provisions', 'not_null', 'provision_constituida', CAST(id_provision AS VARCHAR), 1 FROM loan_provisions WHERE provision_constituida IS NULL
  UNION ALL SELECT 'loan_provisions', 'primary_key', 'id_provision', CAST(id_provision AS VARCHAR), count(*) FROM loan_provisions WHERE id_provision IS NOT NULL GROUP BY id_provision HAVING count(*) > 1
  UNION ALL SELECT 'credit_products', 'not_null', 'activo', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE activo IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'categoria_riesgo', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE categoria_riesgo IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'codigo_producto', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE codigo_producto IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'descripcion', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE descripcion IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'fecha_actualizacion', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE fecha_actualizacion IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'fecha_creacion', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE fecha_creacion IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'grado_credito', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE grado_credito IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'id_producto', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE id_producto IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'linea_negocio', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE linea_negocio IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'monto_maximo', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE monto_maximo IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'monto_minimo', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE monto_minimo IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'plazo_maximo_meses', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE plazo_maximo_meses IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'proposito_credito', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE proposito_credito IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'requiere_colateral', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE requiere_colateral IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'tasa_interes_base', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE tasa_interes_base IS NULL
  UNION ALL SELECT 'credit_products', 'not_null', 'tipo_producto', CAST(id_producto AS VARCHAR), 1 FROM credit_products WHERE tipo_producto IS NULL
  UNION ALL SELECT 'credit_products', 'primary_key', 'id_producto', CAST(id_producto AS VARCHAR), count(*) FROM credit_products WHERE id_producto IS NOT NULL GROUP BY id_producto HAVING count(*) > 1
  UNION ALL SELECT 'credit_products', 'unique', 'codigo_producto', upper(trim(codigo_producto)), count(*) FROM credit_products WHERE codigo_producto IS NOT NULL GROUP BY upper(trim(codigo_producto)) HAVING count(*) > 1
  UNION ALL SELECT 'rating_bands', 'not_null', 'activo', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE activo IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'banda_lgd', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE banda_lgd IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'banda_pd', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE banda_pd IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'categoria_regulatoria', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE categoria_regulatoria IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'codigo_riesgo', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE codigo_riesgo IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'fecha_creacion', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE fecha_creacion IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'grado_interno', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE grado_interno IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'id_riesgo', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE id_riesgo IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'lgd_esperada', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE lgd_esperada IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'pd_maximo', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE pd_maximo IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'pd_minimo', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE pd_minimo IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'rating_maestro', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE rating_maestro IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'requiere_provision_especial', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE requiere_provision_especial IS NULL
  UNION ALL SELECT 'rating_bands', 'not_null', 'sub_grado', CAST(id_riesgo AS VARCHAR), 1 FROM rating_bands WHERE sub_grado IS NULL
  UNION ALL SELECT 'rating_bands', 'primary_key', 'id_riesgo', CAST(id_riesgo AS VARCHAR), count(*) FROM rating_bands WHERE id_riesgo IS NOT NULL GROUP BY id_riesgo HAVING count(*) > 1
  UNION ALL SELECT 'rating_bands', 'unique', 'codigo_riesgo', upper(trim(codigo_riesgo)), count(*) FROM rating_bands WHERE codigo_riesgo IS NOT NULL GROUP BY upper(trim(codigo_riesgo)) HAVING count(*) > 1
  UNION ALL SELECT 'loan_months', 'foreign_key', 'id_producto', CAST(id_producto AS VARCHAR), 1 FROM loan_months WHERE id_producto IS NOT NULL AND id_producto NOT IN (SELECT id_producto FROM credit_products WHERE id_producto IS NOT NULL)
  UNION ALL SELECT 'loan_months', 'foreign_key', 'id_riesgo', CAST(id_riesgo AS VARCHAR), 1 FROM loan_months WHERE id_riesgo IS NOT NULL AND id_riesgo NOT IN (SELECT id_riesgo FROM rating_bands WHERE id_riesgo IS NOT NULL)
) v(table_name, rule, column_name, key_value, rows)
