-- Latest event per user and movie over the log and the valid topic messages.
{current}
