"""Named queries: each is a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``: the topic
(``tx_messages``), the stored transaction table (``tx_facts``), the search
index (``tx_documents``), committed consumer positions and the stored sales
tables.  Jobs that write keep their outputs and checkpoints in a fresh folder
under the session's checkpoint folder and return what they wrote, read back.
"""
