"""Jobs of (spark, data_dir): read the agency's tables and run one operator plan.

Each job returns a lazy DataFrame; nothing is collected to the driver.
"""
