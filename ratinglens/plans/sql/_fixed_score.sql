CAST(((userId % 3 + 3) % 3 + 1) * ((movieId % 7 + 7) % 7)
   + ((userId % 5 + 5) % 5) * ((movieId % 4 + 4) % 4 + 1)
   + ((movieId % 11 + 11) % 11) AS DOUBLE)
