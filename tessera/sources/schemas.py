"""Declared schemas of the raw exports.

Reading with a declared schema avoids inference jobs, pins the types every
operator relies on, and fails fast when an export drifts.
"""

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "category": _struct(("category_id", _L), ("name", _S), ("last_update", _TS)),
    "film": _struct(
        ("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
        ("language_id", _I), ("rental_duration", _I), ("rental_rate", T.DecimalType(4, 2)),
        ("length", _I), ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
        ("special_features", T.ArrayType(_S, True)), ("last_update", _TS)),
    "film_category": _struct(("film_id", _L), ("category_id", _L), ("last_update", _TS)),
    "actor": _struct(("actor_id", _L), ("first_name", _S), ("last_name", _S),
                     ("last_update", _TS)),
    "film_actor": _struct(("actor_id", _L), ("film_id", _L), ("last_update", _TS)),
    "inventory": _struct(("inventory_id", _L), ("film_id", _L), ("store_id", _L),
                         ("last_update", _TS)),
    "store": _struct(("store_id", _L), ("city", _S), ("manager", _S), ("last_update", _TS)),
    "renter": _struct(
        ("customer_id", _L), ("store_id", _L), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("address_id", _L), ("activebool", T.BooleanType()),
        ("create_date", T.DateType()), ("active", _I), ("last_update", _TS)),
    "address": _struct(
        ("address_id", _L), ("address", _S), ("address2", _S), ("district", _S),
        ("city_id", _L), ("city", _S), ("country_id", _L), ("country", _S),
        ("postal_code", _S), ("phone", _S), ("last_update", _TS)),
    "rental": _struct(
        ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
        ("return_date", _TS), ("staff_id", _L), ("last_update", _TS)),
    "payment": _struct(
        ("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
        ("amount", T.DecimalType(5, 2)), ("payment_date", _TS)),
    "houses": _struct(
        ("id", _L), ("date", _S), ("price", _D), ("bedrooms", _L), ("bathrooms", _D),
        ("sqft_living", _L), ("sqft_lot", _L), ("floors", _D), ("waterfront", _L),
        ("view", _L), ("condition", _L), ("grade", _L), ("sqft_above", _L),
        ("sqft_basement", _L), ("yr_built", _L), ("yr_renovated", _L), ("zipcode", _L),
        ("lat", _D), ("long", _D), ("sqft_living15", _L), ("sqft_lot15", _L)),
    "subscribers": _struct(
        ("customerID", _S), ("gender", _S), ("SeniorCitizen", _L), ("Partner", _S),
        ("Dependents", _S), ("tenure", _L), ("PhoneService", _S), ("MultipleLines", _S),
        ("InternetService", _S), ("OnlineSecurity", _S), ("OnlineBackup", _S),
        ("DeviceProtection", _S), ("TechSupport", _S), ("StreamingTV", _S),
        ("StreamingMovies", _S), ("Contract", _S), ("PaperlessBilling", _S),
        ("PaymentMethod", _S), ("MonthlyCharges", _D), ("TotalCharges", _S), ("Churn", _S)),
}

RENTAL_TABLES = ["category", "film", "film_category", "actor", "film_actor", "inventory",
                 "renter", "address", "rental", "payment"]
