-- Reference result of the ingest name list job, stated in SQL over the input tables.
SELECT name FROM name_list
