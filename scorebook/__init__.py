"""Ball-by-ball cricket analytics on Apache Spark.

``functions`` contains scalar SQL expressions, ``operators`` the DataFrame transformations built on
them, ``sources`` table I/O, ``plans`` batch jobs, ``streaming`` streaming jobs, ``learning`` machine
learning models, and ``queries`` one entry point per result, each reading a directory of tables.
"""
