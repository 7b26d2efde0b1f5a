"""Declared schemas of the messages and documents the jobs parse."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)

# Readings are whole numbers: decimal(10,0) rounds fractions half away from zero and
# turns values of more than ten digits into null.
READING_VALUE_TYPE = DecimalType(10, 0)
PRICE_TYPE = DecimalType(18, 6)

MEASUREMENT = StructType([
    StructField("Value", READING_VALUE_TYPE),
    StructField("Unit", StringType()),
])

# Captured envelope, as stored by the capture.
ENVELOPE = StructType([
    StructField("seq_no", LongType()),
    StructField("hub_partition", IntegerType()),
    StructField("enqueued_time", TimestampType()),
    StructField("body", BinaryType()),
])

# Readings table layout: what is stored for every envelope.
READINGS_TABLE = StructType([
    StructField("MeterId", StringType()),
    StructField("SupplierId", StringType()),
    StructField("Measurement", MEASUREMENT),
    StructField("ObservationTime", TimestampType()),
])

# Fields of the instance metadata document that identify a VM.
_IP_ADDRESS = StructType([StructField("privateIpAddress", StringType())])
_INTERFACE = StructType([
    StructField("ipv4", StructType([StructField("ipAddress", ArrayType(_IP_ADDRESS))])),
])
INSTANCE_METADATA = StructType([
    StructField("compute", StructType([
        StructField("name", StringType()),
        StructField("resourceGroupName", StringType()),
        StructField("location", StringType()),
        StructField("sku", StringType()),
        StructField("vmSize", StringType()),
    ])),
    StructField("network", StructType([
        StructField("interface", ArrayType(_INTERFACE)),
    ])),
])

# Eviction notice, as posted to the handler.
NOTICE = StructType([
    StructField("name", StringType()),
    StructField("rgname", StringType()),
    StructField("location", StringType()),
    StructField("privateIP", StringType()),
    StructField("sku", StringType()),
    StructField("vmSize", StringType()),
    StructField("vmPrice", PRICE_TYPE),
    StructField("spotVmPrice", PRICE_TYPE),
])

# One item of the retail price catalog, field order as listed by the service.
PRICE_ITEM_FIELDS = [
    ("currencyCode", StringType()), ("tierMinimumUnits", PRICE_TYPE),
    ("retailPrice", PRICE_TYPE), ("unitPrice", PRICE_TYPE),
    ("armRegionName", StringType()), ("location", StringType()),
    ("effectiveStartDate", TimestampType()), ("meterId", StringType()),
    ("meterName", StringType()), ("productId", StringType()), ("skuId", StringType()),
    ("productName", StringType()), ("skuName", StringType()),
    ("serviceName", StringType()), ("serviceId", StringType()),
    ("serviceFamily", StringType()), ("unitOfMeasure", StringType()),
    ("type", StringType()), ("isPrimaryMeterRegion", BooleanType()),
    ("armSkuName", StringType()), ("reservationTerm", StringType()),
]
PRICE_ITEM = StructType([StructField(n, t) for n, t in PRICE_ITEM_FIELDS])
PRICE_ITEM_NAMES = [n for n, _ in PRICE_ITEM_FIELDS]
