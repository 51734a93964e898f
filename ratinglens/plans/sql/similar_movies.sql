-- Movies liked by the same users as each well-liked movie.
{similar}
