"""Table schemas of the loan warehouse and readers that apply them.

Every table is one Parquet dataset named after the table under a base folder.
The schemas are the data contract: readers apply them explicitly so a job never
depends on inference, and tests build inputs with the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "credit_products": (
        "id_producto int, codigo_producto string, linea_negocio string, tipo_producto string, "
        "proposito_credito string, grado_credito string, categoria_riesgo string, "
        "tasa_interes_base decimal(5,2), plazo_maximo_meses int, monto_minimo decimal(12,2), "
        "monto_maximo decimal(12,2), requiere_colateral boolean, tipo_colateral string, "
        "descripcion string, activo boolean, fecha_creacion timestamp, fecha_actualizacion timestamp"
    ),
    "rating_bands": (
        "id_riesgo int, codigo_riesgo string, rating_maestro string, grado_interno string, "
        "sub_grado string, banda_pd string, pd_minimo decimal(6,4), pd_maximo decimal(6,4), "
        "banda_lgd string, lgd_esperada decimal(5,4), categoria_regulatoria string, "
        "requiere_provision_especial boolean, activo boolean, fecha_creacion timestamp"
    ),
    "customer_profiles": (
        "id_cliente bigint, codigo_cliente string, fecha_observacion date, edad int, "
        "grupo_edad string, ingreso_anual decimal(12,2), bracket_ingreso string, "
        "tipo_vivienda string, anos_empleo int, categoria_empleo string, "
        "longitud_historial_crediticio int, tiene_default_previo boolean, segmento_cliente string, "
        "score_crediticio decimal(5,2), region string, estado string, ciudad string, "
        "fecha_actualizacion timestamp"
    ),
    "loan_months": (
        "id_prestamo bigint, numero_prestamo string, id_fecha int, id_cliente bigint, "
        "id_producto int, id_riesgo int, id_fecha_originacion int, monto_original decimal(12,2), "
        "monto_actual decimal(12,2), saldo_pendiente decimal(12,2), tasa_interes decimal(5,2), "
        "plazo_meses int, plazo_restante int, estado_prestamo string, dias_mora int, "
        "categoria_mora string, probabilidad_default decimal(6,4), perdida_dado_default decimal(5,4), "
        "exposicion_en_default decimal(12,2), perdida_esperada decimal(12,2), score_riesgo decimal(6,2), "
        "ingreso_cliente decimal(12,2), ratio_deuda_ingreso decimal(5,4), "
        "ratio_prestamo_ingreso decimal(5,4), pago_mensual_estimado decimal(10,2), en_default boolean, "
        "provision_requerida decimal(12,2), provision_constituida decimal(12,2), "
        "total_pagos_realizados decimal(12,2), total_intereses_pagados decimal(12,2), "
        "total_capital_pagado decimal(12,2), fecha_proceso date, usuario_proceso string, "
        "fecha_creacion timestamp, fecha_actualizacion timestamp"
    ),
    "loan_payments": (
        "id_pago bigint, numero_prestamo string, id_fecha_pago int, numero_cuota int, "
        "monto_total_pago decimal(10,2), monto_capital decimal(10,2), monto_interes decimal(10,2), "
        "monto_mora decimal(10,2), monto_otros_cargos decimal(10,2), estado_pago string, "
        "dias_retraso int, canal_pago string, fecha_creacion timestamp"
    ),
    "loan_provisions": (
        "id_provision bigint, numero_prestamo string, id_fecha int, provision_anterior decimal(12,2), "
        "provision_calculada decimal(12,2), provision_constituida decimal(12,2), "
        "ajuste_provision decimal(12,2), motivo_ajuste string, tipo_provision string, "
        "metodologia string, fecha_creacion timestamp"
    ),
    "loan_applications": (
        "application_id bigint, loan_id string, received_at timestamp, person_age int, "
        "person_income bigint, person_home_ownership string, person_emp_length int, "
        "loan_intent string, loan_grade string, loan_amnt bigint, loan_int_rate double, "
        "loan_status string, loan_percent_income double, cb_person_default_on_file string, "
        "cb_person_cred_hist_length int, loan_term int, monthly_payment double, geo_region string, "
        "employment_type string, industry string, pep_flag int, collateral_notes string"
    ),
    "snapshot_feed": (
        "loan_id string, snapshot_date date, default_flag int, person_age int, person_income bigint, "
        "person_home_ownership string, person_emp_length int, loan_intent string, loan_grade string, "
        "loan_amnt bigint, loan_int_rate double, loan_term int, loan_term_est int, "
        "cb_person_cred_hist_length int, debt_to_income_ratio double, loan_to_income_ratio double, "
        "risk_score double, status_final string, origination_date date, closure_date date, "
        "default_date date, outstanding_at_default double, loss_amount double, "
        "recovered_amount double, geo_region string, employment_type string, industry string, "
        "pep_flag int, high_risk_flag int, monthly_payment_estimate double, qc_error int, "
        "processing_timestamp timestamp, batch_id string, source_file string, data_version string"
    ),
    "loan_tape": (
        "loan_id string, loan_amnt double, funded_amnt double, int_rate double, installment double, "
        "term string, grade string, sub_grade string, emp_length string, home_ownership string, "
        "annual_inc double, verification_status string, issue_d string, loan_status string, "
        "purpose string, addr_state string, dti double, earliest_cr_line string, "
        "fico_range_low double, fico_range_high double, open_acc double, revol_bal double, "
        "revol_util double, total_acc double, inq_last_6mths double, out_prncp double, "
        "total_pymnt double, total_rec_prncp double, recoveries double, last_pymnt_d string, "
        "next_pymnt_d string, application_type string, credit_line_type string, "
        "credit_limit double, current_balance double, utilization_rate double"
    ),
    "model_scores": (
        "score_id bigint, loan_id string, model_name string, score_month date, split string, "
        "target int, score double"
    ),
    "credit_line_months": (
        "line_id bigint, month_end date, credit_line_type string, credit_limit double, "
        "current_balance double, available_credit double, utilization_rate double, int_rate double, "
        "grade string, months_since_origination int, defaulted int, ead_at_default double"
    ),
    "loan_workouts": (
        "workout_id bigint, loan_id string, issue_d date, default_month date, closed_month date, grade string, "
        "purpose string, home_ownership string, collateral_type string, ltv_ratio double, loan_amnt double, "
        "int_rate double, annual_inc double, dti double, fico_range_low double, exposure_at_default double, "
        "lgd_estimate double, provision_held double, recovered_amount double, collection_cost double"
    ),
    "catalogue_changes": (
        "change_id bigint, catalogo string, codigo string, fecha_cambio timestamp, activo boolean, "
        "tasa_interes_base decimal(5,2), lgd_esperada decimal(5,4)"
    ),
}
# The archive of defaulted lines has the layout of the live table.
SCHEMAS["defaulted_line_months"] = SCHEMAS["credit_line_months"]

# The 35 columns of a daily loan snapshot, in stored order.
SNAPSHOT_COLUMNS = [
    f.split(" ")[0] for f in SCHEMAS["snapshot_feed"].split(", ")
]

# Snapshot columns a stored history must carry (all but the two estimates).
SNAPSHOT_REQUIRED_COLUMNS = [
    c for c in SNAPSHOT_COLUMNS if c not in ("loan_term_est", "monthly_payment_estimate")
]


def schema_of(name: str) -> T.StructType:
    """The StructType of a warehouse table."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, stored_columns: bool = False) -> DataFrame:
    """Read one warehouse table from ``base_dir`` with its declared schema.

    A declared column that the files lack reads as null.  With ``stored_columns`` it
    is left out instead, so that checks of the structure can see that it is missing.
    """
    if name in SCHEMAS:
        table = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
        if stored_columns:
            stored = set(spark.read.parquet(table_path(base_dir, name)).columns)
            return table.select(*[c for c in table.columns if c in stored])
        return table
    return spark.read.parquet(table_path(base_dir, name))
