"""Star schema of the flight warehouse: nine dimensions and a fact table with one row per ticket.

Table and column names are in Spanish because downstream reporting tools expect them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.schema import DimensionRole, Table
from starmill.sources.datasets import read_dataset


def _value_dimension(name: str, key_column: str, value_column: str) -> Table:
    return Table(name, value_column, {key_column: "bigint", value_column: "string"})


AIRLINES = Table(
    "Dim_Aerolinea",
    "codigo_iata",
    {"aerolinea_key": "bigint", "codigo_iata": "string", "nombre": "string"},
)
AIRPORTS = Table(
    "Dim_Aeropuerto",
    "codigo_iata",
    {
        "aeropuerto_key": "bigint",
        "codigo_iata": "string",
        "nombre": "string",
        "ciudad": "string",
        "pais": "string",
    },
)
PASSENGERS = Table(
    "Dim_Pasajero",
    "passenger_id",
    {
        "pasajero_key": "bigint",
        "passenger_id": "string",
        "genero": "string",
        "edad": "smallint",
        "nacionalidad": "string",
    },
)
DATES = Table(
    "Dim_Fecha",
    "fecha_key",
    {
        "fecha_key": "bigint",
        "fecha_completa": "date",
        "anio": "smallint",
        "mes": "smallint",
        "nombre_mes": "string",
        "dia": "smallint",
        "trimestre": "smallint",
        "nombre_dia": "string",
        "es_fin_semana": "boolean",
    },
)
AIRCRAFT_TYPES = _value_dimension("Dim_Aeronave", "aeronave_key", "tipo_aeronave")
CABINS = _value_dimension("Dim_ClaseCabina", "clase_cabina_key", "nombre_clase")
CHANNELS = _value_dimension("Dim_CanalVenta", "canal_venta_key", "nombre_canal")
PAYMENT_METHODS = _value_dimension("Dim_MetodoPago", "metodo_pago_key", "nombre_metodo")
STATUSES = _value_dimension("Dim_EstadoVuelo", "estado_vuelo_key", "nombre_estado")

AIRLINE = DimensionRole(
    "aerolinea_key", AIRLINES, "airline_code", {"nombre": "airline_name"}
)
ORIGIN = DimensionRole("aeropuerto_origen_key", AIRPORTS, "origin_airport")
DESTINATION = DimensionRole("aeropuerto_destino_key", AIRPORTS, "destination_airport")
AIRCRAFT = DimensionRole("aeronave_key", AIRCRAFT_TYPES, "aircraft_type")
CABIN = DimensionRole("clase_cabina_key", CABINS, "cabin_class")
PASSENGER = DimensionRole(
    "pasajero_key",
    PASSENGERS,
    "passenger_id",
    {
        "genero": "passenger_gender",
        "edad": "passenger_age",
        "nacionalidad": "passenger_nationality",
    },
)
CHANNEL = DimensionRole("canal_venta_key", CHANNELS, "sales_channel")
PAYMENT = DimensionRole("metodo_pago_key", PAYMENT_METHODS, "payment_method")
STATUS = DimensionRole("estado_vuelo_key", STATUSES, "status")
DEPARTURE_DAY = DimensionRole("fecha_salida_key", DATES, "fecha_salida_key")
BOOKING_DAY = DimensionRole("fecha_reserva_key", DATES, "fecha_reserva_key")

VALUE_ROLES = (AIRCRAFT, CABIN, CHANNEL, PAYMENT, STATUS)
# Date keys are derived from timestamps; all other keys are looked up. Passenger is the only
# dimension that grows with the fact table, so it is joined first, while the input is a plain scan.
LOOKUP_ROLES = (PASSENGER, AIRLINE, ORIGIN, DESTINATION, *VALUE_ROLES)
ROLES = (*LOOKUP_ROLES, DEPARTURE_DAY, BOOKING_DAY)

FACTS = Table(
    "Fact_Vuelos",
    "record_id",
    {
        "vuelo_key": "bigint",
        "record_id": "bigint",
        "aerolinea_key": "bigint",
        "aeropuerto_origen_key": "bigint",
        "aeropuerto_destino_key": "bigint",
        "aeronave_key": "bigint",
        "clase_cabina_key": "bigint",
        "pasajero_key": "bigint",
        "canal_venta_key": "bigint",
        "metodo_pago_key": "bigint",
        "estado_vuelo_key": "bigint",
        "fecha_salida_key": "bigint",
        "fecha_reserva_key": "bigint",
        "numero_vuelo": "string",
        "asiento": "string",
        "fecha_hora_salida": "timestamp_ntz",
        "fecha_hora_llegada": "timestamp_ntz",
        "fecha_hora_reserva": "timestamp_ntz",
        "duracion_min": "smallint",
        "retraso_min": "smallint",
        "precio_ticket_original": "decimal(10,2)",
        "moneda_original": "string",
        "precio_ticket_usd": "decimal(10,2)",
        "maletas_total": "smallint",
        "maletas_facturadas": "smallint",
    },
    month_of="fecha_hora_salida",
)
FOREIGN_KEYS = tuple(
    name for name in FACTS.columns if name in {r.foreign_key for r in ROLES}
)

# Maps each non-key fact column to its source ticket column.
FACT_SOURCE_COLUMNS = {
    "numero_vuelo": "flight_number",
    "asiento": "seat",
    "fecha_hora_salida": "departure_datetime",
    "fecha_hora_llegada": "arrival_datetime",
    "fecha_hora_reserva": "booking_datetime",
    "duracion_min": "duration_min",
    "retraso_min": "delay_min",
    "precio_ticket_original": "ticket_price",
    "moneda_original": "currency",
    "precio_ticket_usd": "ticket_price_usd_est",
    "maletas_total": "bags_total",
    "maletas_facturadas": "bags_checked",
}

# Maps each date key to the ticket timestamp it is derived from.
DATE_KEY_SOURCE_COLUMNS = {
    "fecha_salida_key": "departure_datetime",
    "fecha_reserva_key": "booking_datetime",
}

VALUE_DIMENSIONS = tuple(role.dimension for role in VALUE_ROLES)
DIMENSIONS = (AIRLINES, AIRPORTS, PASSENGERS, DATES, *VALUE_DIMENSIONS)
TABLES = (FACTS, *DIMENSIONS)

DELAYED = "DELAYED"
CANCELLED = "CANCELLED"

# Dimension members seeded into a new warehouse. Surrogate keys are assigned from 1 in this order.
SEED_MEMBERS = {
    STATUSES: ("ON_TIME", DELAYED, CANCELLED),
    CABINS: ("ECONOMY", "PREMIUM_ECONOMY", "BUSINESS"),
    CHANNELS: ("APP", "WEB", "AEROPUERTO", "CALL_CENTER", "AGENCIA"),
    PAYMENT_METHODS: ("EFECTIVO", "TARJETA", "TRANSFERENCIA", "PAYPAL", "PUNTOS"),
}


class StoredWarehouse:
    """Read-only access to the warehouse stored in a data directory.

    The five single-attribute dimensions share one table, ``dim_valores``, with ``tabla`` as the
    discriminator column. Every other table is stored under its lowercase name.
    """

    _SHARED_COLUMNS = {"valor_key": "bigint", "tabla": "string", "nombre": "string"}

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def read(self, table: Table) -> DataFrame:
        if table not in VALUE_DIMENSIONS:
            return read_dataset(
                self._spark, self._data_dir, table.name.lower(), table.columns
            )
        shared_df = read_dataset(
            self._spark, self._data_dir, "dim_valores", self._SHARED_COLUMNS
        )
        members = shared_df.filter(F.col("tabla") == table.name).select(
            "valor_key", "nombre"
        )
        return members.toDF(*table.columns)
