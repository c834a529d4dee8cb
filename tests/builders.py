"""Small hand-made tables for the tests.  All ids, names and values are made up."""

from datetime import datetime

from basketry.sources.tables import RAW_SCHEMAS


def table(spark, name, rows):
    """A DataFrame of table ``name`` from dicts; absent columns are NULL."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def ts(text):
    return datetime.fromisoformat(text)


def order(order_id, customer_id=None, status="delivered", bought="2018-01-10 10:00:00",
          delivered=None, promised="2018-01-20 00:00:00"):
    return {"order_id": order_id, "customer_id": customer_id or f"c-{order_id}", "status_pedido": status,
            "data_compra": ts(bought) if bought else None,
            "data_entrega_cliente": ts(delivered) if delivered else None,
            "prazo_estimado_entrega": ts(promised) if promised else None}


def customer(customer_id, person, city="cidade", state="SP"):
    return {"customer_id": customer_id, "customer_unique_id": person, "customer_city": city,
            "customer_state": state}


def item(order_id, n, price, freight=1.0, product="p1", seller="s1"):
    return {"order_id": order_id, "order_item_id": n, "product_id": product, "seller_id": seller,
            "price": None if price is None else float(price),
            "freight_value": None if freight is None else float(freight)}


def payment(order_id, value, kind="credit_card", seq=1, installments=1):
    return {"order_id": order_id, "payment_sequential": seq, "payment_type": kind,
            "payment_installments": installments, "payment_value": None if value is None else float(value)}


def product(product_id, category="casa"):
    return {"product_id": product_id, "product_category_name": category}
