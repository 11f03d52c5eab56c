"""Jobs and reports composed from the operators.

``layers``     the Bronze, Silver, quality and Gold jobs on layer folders
``scenarios``  ready-to-run jobs over a data folder holding the raw tables,
               one function per report or job, each taking (spark, data_dir)
"""
