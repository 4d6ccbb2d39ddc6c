"""Entry points that expose each job and report as a function of a SparkSession and a folder of exported tables.

The input folder is read-only and holds each table as `<name>.parquet`. Jobs that write tables run in a scratch
namespace under the session's shared folder, and their queries return the output read back from that namespace.
"""
