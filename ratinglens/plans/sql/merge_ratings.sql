-- Every rating with its movie's title, genres and release year.
{merged}
