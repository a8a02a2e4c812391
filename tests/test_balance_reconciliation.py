"""Movements of a small made-up loan book."""

from __future__ import annotations

from decimal import Decimal

from lendscope.plans.balance_reconciliation import loan_movements, reconcile

MONTHS = "numero_prestamo string, id_fecha int, saldo_pendiente decimal(12,2), provision_constituida decimal(12,2)"
PAYMENTS = "id_pago long, numero_prestamo string, id_fecha_pago int, monto_capital decimal(10,2), estado_pago string"
PROVISIONS = "id_fecha int, provision_constituida decimal(12,2)"


def test_each_change_has_its_cause(spark):
    d = Decimal
    months = spark.createDataFrame([
        ("A", 20240131, d(100), d(5)), ("B", 20240131, d(50), None),
        ("A", 20240229, d(80), d(4)), ("C", 20240229, d(30), d(1)), ("C", 20240331, None, d(2))], MONTHS)
    payments = spark.createDataFrame([
        (1, "A", 20240131, d(9), "APLICADO"), (2, "A", 20240229, d(15), "APLICADO"), (2, "A", 20240229, d(15), "APLICADO"),
        (3, "A", 20240210, d(7), "RECHAZADO"), (4, "B", 20240210, d(50), "APLICADO"), (5, "C", 20240401, d(30), "APLICADO")], PAYMENTS)
    ledger = spark.createDataFrame([(20240229, d(3)), (20240229, None), (20240331, None)], PROVISIONS)
    found = [tuple(None if value is None else int(value) for value in row) for row in reconcile(loan_movements(months, payments), ledger).orderBy("id_fecha").collect()]
    # Month-end, opening, new, dropped, reduction, closing, principal paid, unexplained, provisions of loans and of the ledger.
    assert found == [(20240131, 0, 150, 0, 0, 150, 0, 0, 5, None), (20240229, 150, 30, 50, 20, 110, 15, 5, 5, 3), (20240331, 110, 0, 80, 30, 0, 0, 30, 2, 0)]


def test_empty_tables(spark):
    none = [spark.createDataFrame([], schema) for schema in (MONTHS, PAYMENTS, PROVISIONS)]
    assert reconcile(loan_movements(*none[:2]), none[2]).count() == 0
